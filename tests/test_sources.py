import tempfile

from pyspark.sql import functions as F

from piste.plans import silver
from piste.sources.tables import batch_schema_report, read_bronze, union_batches


def test_drifting_batches_load_under_the_declared_schema(spark):
    base = tempfile.mkdtemp(prefix="piste-drift-")
    # Made-up batches: one with an extra nested field, one with a numeric id.
    spark.createDataFrame(
        [("a_load_0_5.parquet", 0, ("1", "Cup 1", "2016-01-02", None, "H", "open", None, "extra"), "1", [], "{}")],
        "batch_file string, batch_seq long, cmp struct<cmp_id:string,name:string,comp_start:string,"
        "comp_end:string,host:string,category:string,date:string,sponsor:string>, firstevent string, "
        "availEvents array<struct<event_id:string>>, events string").write.parquet(f"{base}/a")
    spark.createDataFrame(
        [("b_load_5_9.parquet", 1, (7, "Cup 7", "2017-03-04"), 2, None)],
        "batch_file string, batch_seq long, cmp struct<cmp_id:long,name:string,comp_start:string>, "
        "firstevent int, events string").write.parquet(f"{base}/b")
    bronze = read_bronze(spark, f"{base}/a", f"{base}/b")
    assert [f.name for f in bronze.schema.fields] == ["batch_file", "batch_seq", "cmp", "firstevent",
                                                      "availEvents", "events"]
    rows = {r["cmp"]["cmp_id"]: r for r in bronze.collect()}
    assert set(rows) == {"1", "7"}
    assert rows["7"]["firstevent"] == "2"
    comps = {r["comp_id"]: r["comp_year"] for r in silver.build_competitions(bronze).collect()}
    assert comps == {1: 2016, 7: 2017}
    report = batch_schema_report(spark, [f"{base}/a", f"{base}/b"])
    types = {(r["batch"].rsplit("/", 1)[1], r["field"]): r["type"] for r in report.collect()}
    assert types[("a", "cmp.sponsor")] == "string"
    assert types[("b", "cmp.cmp_id")] == "bigint"
    assert types[("a", "cmp.cmp_id")] == "string"


def test_union_keeps_repeated_rows(spark):
    a = spark.createDataFrame([("f", 0, None, None, None, "x")],
                              "batch_file string, batch_seq long, cmp struct<cmp_id:string>, firstevent string, "
                              "availEvents array<string>, events string")
    both = union_batches([a, a])
    assert both.count() == 2
    assert both.where(F.col("events") == "x").count() == 2
