import pytest

from civicmatch.plans import grants as G
from helpers import check_against_sql

CASES = [
    (G.grants_column_profile, G.GRANTS_COLUMN_PROFILE_SQL),
    (G.grants_numeric_summary, G.GRANTS_NUMERIC_SUMMARY_SQL),
    (G.invalid_years, G.INVALID_YEARS_SQL),
    (G.full_row_duplicates, G.FULL_ROW_DUPLICATES_SQL),
    (G.policy_area_distribution, G.POLICY_AREA_DISTRIBUTION_SQL),
    (G.policy_area_extremes, G.POLICY_AREA_EXTREMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        check_against_sql(spark, d, job, sql, f"{job.__name__}@{d}")
