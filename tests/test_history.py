"""Client histories worked out by hand."""

from callwise.operators.history import history_features


def test_history_counts_only_calls_before_the_campaign(spark):
    rows = [
        (1, 7, 1, "2020-01-01 10:00", "no"),
        (2, 7, 1, "2020-01-03 09:00", "yes"),
        (3, 7, 2, "2020-01-05 08:59", "no"),  # one day and 23:59 after contact 2
        (4, 7, 2, "2020-01-06 09:00", "yes"),
        (5, 7, 1, "2020-01-07 09:00", "no"),  # still the first campaign: nothing came before that
        (6, 7, 3, "2020-01-05 08:59", "no"),  # at the moment of contact 3, which is not before it
        (7, 8, 2, "2020-02-01 00:00", None),
        (8, 8, 4, "2020-02-02 00:00", "yes"),
    ]
    table = spark.createDataFrame(rows, "contact_id long, client_id long, campaign_id long, ts string, y string")
    found = history_features(table.selectExpr("*", "cast(ts as timestamp) as contact_ts"))
    assert {tuple(r) for r in found.select("contact_id", "campaign", "pdays", "previous", "poutcome").collect()} == {
        (1, 1, 999, 0, "nonexistent"),
        (2, 2, 999, 0, "nonexistent"),
        (3, 1, 1, 2, "success"),
        (4, 2, 3, 2, "success"),
        (5, 3, 999, 0, "nonexistent"),
        (6, 1, 1, 2, "success"),
        (7, 1, 999, 0, "nonexistent"),
        (8, 1, 1, 1, "failure"),
    }
