"""Jobs on all inputs, over time and over all clients, against properties their results must have."""

import datetime as dt

from pyspark.sql import functions as F

from callwise.functions.columns import utc_start
from callwise.operators import evaluation as E
from callwise.plans import modeling, selection
from callwise.plans.inputs import labelled
from callwise.sources.contacts import CONTACT_LOG_SCHEMA, TRAINING_COLUMNS, read_training_csv
from tests.conftest import data_dir


def test_models_on_all_inputs_rank_held_out_contacts(spark):
    folder = data_dir("sf0.01")
    labels = labelled(spark, folder).select("contact_id", "label")
    for job, least in ((modeling.decision_tree_all_features, 0.57), (modeling.gaussian_nb_all_features, 0.62), (modeling.decision_tree_classify, 0.62)):
        scored = job(spark, folder).join(labels, "contact_id")
        assert E.roc_auc(scored.withColumn("g", F.lit(0)), ["g"], "label", "prob").first()["auc"] > least


def test_backtest_trains_on_all_earlier_quarters(spark):
    rows = modeling.quarterly_backtest(spark, data_dir("sf0.001")).orderBy("quarter").collect()
    assert len(rows) > 5
    for before, after in zip(rows, rows[1:]):
        assert after["train_rows"] == before["train_rows"] + before["test_rows"]
    assert all(0 <= r["auc"] <= 1 for r in rows if r["auc"] is not None)


def test_elimination_order_covers_every_indicator(spark):
    folder = data_dir("sf0.001")
    rows = selection.elimination_order(spark, folder).collect()
    names = {r["name"] for r in selection.mutual_information(spark, folder).collect()}
    assert {r["name"] for r in rows} == names and len(rows) == len(names)
    sizes = [sum(r["dropped_in_round"] == i for r in rows) for i in range(1, max(r["dropped_in_round"] or 0 for r in rows) + 1)]
    assert set(sizes[:-1]) == {len(names) // 10} and sizes[-1] <= len(names) // 10
    assert {r["name"] for r in rows if r["ranking"] == 1} == {r["name"] for r in selection.recursive_elimination(spark, folder).collect()}
    assert all(r["ranking"] == len(sizes) - r["dropped_in_round"] + 2 for r in rows if r["dropped_in_round"])


def test_training_files_load_by_name_with_texts_unchanged(spark, tmp_path):
    # A contact made up for the test, with separators, quotes and a line break in its texts.
    names = [c for c in CONTACT_LOG_SCHEMA.fieldNames() if c in TRAINING_COLUMNS]
    cells = dict.fromkeys(names, "") | {"job": '" a;""b""\n c "', "age": "41", "euribor3m": "4.857", "loan": "NA", "y": "yes"}
    source = {"credit_default": "default", "emp_var_rate": "emp.var.rate", "cons_price_idx": "cons.price.idx", "cons_conf_idx": "cons.conf.idx", "nr_employed": "nr.employed"}
    order = names[::-1]
    text = ";".join(source.get(c, c) for c in order) + "\n" + ";".join(cells[c] for c in order) + "\n"
    (tmp_path / "contacts.csv").write_text(text)
    row = read_training_csv(spark, str(tmp_path)).first()
    assert (row["job"], row["age"], row["euribor3m"], row["loan"], row["y"], row["label"]) == (' a;"b"\n c ', 41, 4.857, None, "yes", 1)


def test_quarters_do_not_depend_on_the_time_zone_of_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        ts = F.timestamp_seconds(F.lit(int(dt.datetime(2020, 3, 31, 23, tzinfo=dt.timezone.utc).timestamp())))
        got = spark.range(1).select(F.unix_seconds(utc_start(ts, "quarter"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc).timestamp()
