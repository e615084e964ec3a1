import collections
import math

import pytest

from blotter.plans import cleaning
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_reports(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(cleaning.clean_reports(spark, data_dir), data_dir, cleaning.CLEAN_REPORTS_SQL)
