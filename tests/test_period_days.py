"""Days of operating periods: a period without a real end is listed for days with pings only."""

from fleetlake.operators.monitoring import period_overlaps
from fleetlake.operators.tracks import period_days
from tests.fixture_events import bronze


def test_endless_period_takes_the_days_of_pings(spark):
    periods = spark.sql("""SELECT 'p' AS operating_period_id, organization_id, TIMESTAMP '2026-03-01 08:00:00' AS period_start,
        TIMESTAMP '9999-12-31 00:00:00' AS period_finish FROM VALUES ('o'), ('idle'), (NULL) AS t(organization_id)""")
    # One ping has a clock far in the future.
    pings = spark.sql("""SELECT 'o' AS organization_id, explode(array(TIMESTAMP '2026-03-02 10:00:00', TIMESTAMP '2026-03-04 23:00:00',
        TIMESTAMP '2026-03-04 08:00:00', TIMESTAMP '2026-02-04 08:00:00', TIMESTAMP '9998-01-01 00:00:00', NULL)) AS location_updated_at""")
    assert [(r.organization_id, str(r._day)) for r in period_days(periods, pings).orderBy("_day").collect()] == [
        ("o", "2026-03-02"), ("o", "2026-03-04"), ("o", "9998-01-01")]
    assert period_days(periods, pings.where("false")).count() == 0


def test_endless_periods_overlap_once(spark):
    rows = spark.sql("""SELECT 'create' AS event, 'operating_period' AS on, TIMESTAMP '2026-03-01 00:00:00' AS at,
        struct(id, start, TIMESTAMP '9999-12-31 00:00:00' AS finish) AS data, 'o' AS organization_id
        FROM VALUES ('a', TIMESTAMP '2026-03-01 08:00:00'), ('b', TIMESTAMP '2026-03-03 08:00:00') AS t(id, start)""")
    got = period_overlaps(rows).collect()
    assert [(r.first_id, r.second_id, str(r.overlap_start)) for r in got] == [("a", "b", "2026-03-03 08:00:00")]
    assert period_overlaps(bronze(spark).where("false")).count() == 0
