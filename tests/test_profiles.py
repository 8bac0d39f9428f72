import pytest

from skein.plans import profiles as P
from tests.oracle import assert_same

CASES = [
    (P.profile_latest_values, P.PROFILE_LATEST_VALUES_SQL),
    (P.profile_wide, P.PROFILE_WIDE_SQL),
    (P.profile_value_counts, P.PROFILE_VALUE_COUNTS_SQL),
    (P.enrich_hits_with_city, P.ENRICH_HITS_WITH_CITY_SQL),
    (P.export_hit_cells, P.EXPORT_HIT_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_delete_wins_tie_and_older_cells_change_nothing(spark):
    from skein.operators.profile import latest_values

    rows = [
        ("d1", "info", "city", "2026-01-02 00:00:00", "Put", "Oslo"),
        ("d1", "info", "city", "2026-01-02 00:00:00", "Delete", ""),
        ("d1", "info", "age", "2026-01-01 00:00:00", "Put", "30"),
        ("d1", "info", "age", "2026-01-01 00:00:00", "Put", "31"),
        ("d2", "info", "city", "2026-01-03 00:00:00", "Put", ""),
        ("d2", "info", "city", "2026-01-01 00:00:00", "Put", "Rome"),
    ]
    schema = "row_key string, family string, qualifier string, t string, cell_type string, value string"
    cells = spark.createDataFrame(rows, schema).selectExpr("*", "to_timestamp(t) AS cell_ts").drop("t")
    got = {(r.row_key, r.qualifier, r.value) for r in latest_values(cells).collect()}
    assert got == {("d1", "age", "31"), ("d2", "city", "")}
    older = spark.createDataFrame([("d1", "info", "age", "2025-01-01 00:00:00", "Put", "99")], schema).selectExpr(
        "*", "to_timestamp(t) AS cell_ts").drop("t")
    assert {(r.row_key, r.qualifier, r.value) for r in latest_values(cells.unionByName(older)).collect()} == got
