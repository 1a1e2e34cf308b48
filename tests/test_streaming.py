"""Streaming jobs give the batch answer and survive restarts without duplicates."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelscope.operators import geo as G
from parcelscope.operators import quality as Q
from parcelscope.operators.panel import address_export, valuation_panel
from parcelscope.operators.index import inflation_rates
from parcelscope.sources.tables import Inputs
from parcelscope.streaming import jobs
from parcelscope.streaming.jobs import (
    AREA_AVERAGES_SCHEMA,
    DUPLICATE_KEYS_SCHEMA,
    area_averages,
    ingest_stream,
    key_versions,
    locate_stream,
)
from parcelscope.streaming.operators import latest_snapshot, stream_aggregate, tax_report_stream
from tests.compare import norm_rows
from tests.conftest import data_root


def land_parts(source: str, folder: str, parts: int) -> list[str]:
    """Split a delivered tax report into ``parts`` files in arrival order."""
    table = pq.read_table(source)
    step = (table.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = f"{folder}/tax_report_part{i}.parquet"
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_ingest_stream_restarts_without_loss_or_duplicates(spark, scratch_dir):
    source = f"{data_root()}/odd/tax_report.parquet"
    staged = f"{scratch_dir}/staged"
    landing = f"{scratch_dir}/landing"

    os.makedirs(staged)
    os.makedirs(landing)
    parts = land_parts(source, staged, 3)
    schema = spark.read.parquet(source).schema
    out, ckpt = f"{scratch_dir}/table", f"{scratch_dir}/ckpt"
    # First run sees two files, the second run sees the third, the third run nothing new.
    for name in parts[:2]:
        os.link(name, f"{landing}/{os.path.basename(name)}")
    ingest_stream(tax_report_stream(spark, landing, raw_schema=schema), out, ckpt)
    os.link(parts[2], f"{landing}/{os.path.basename(parts[2])}")
    ingest_stream(tax_report_stream(spark, landing, raw_schema=schema), out, ckpt)
    result = ingest_stream(tax_report_stream(spark, landing, raw_schema=schema), out, ckpt)
    batch = Inputs(spark, f"{data_root()}/odd").tax_report()
    assert norm_rows(result.collect()) == norm_rows(batch.collect())


def test_stream_aggregates_equal_batch(spark, scratch_dir):
    source = f"{data_root()}/odd/tax_report.parquet"

    os.makedirs(f"{scratch_dir}/landing")
    land_parts(source, f"{scratch_dir}/landing", 4)
    schema = spark.read.parquet(source).schema
    batch = Inputs(spark, f"{data_root()}/odd").tax_report()

    def stream():
        return tax_report_stream(spark, f"{scratch_dir}/landing", raw_schema=schema)

    for _ in range(2):  # the second run resumes from the checkpoint and changes nothing
        stream_aggregate(area_averages(stream()), f"{scratch_dir}/avg", f"{scratch_dir}/avg_ckpt")
    got = latest_snapshot(spark, f"{scratch_dir}/avg", ["report_year", "fsa"], AREA_AVERAGES_SCHEMA)
    assert norm_rows(got.collect()) == norm_rows(area_averages(batch).collect())

    def repeated(df):
        return df.where(F.col("n") > 1).select("pid", "report_year", "n",
                                               F.size("_versions").cast("bigint").alias("versions"))

    stream_aggregate(key_versions(stream()), f"{scratch_dir}/dup", f"{scratch_dir}/dup_ckpt",
                     keep=repeated)
    got = latest_snapshot(spark, f"{scratch_dir}/dup", ["pid", "report_year"], DUPLICATE_KEYS_SCHEMA)
    assert norm_rows(got.collect()) == norm_rows(Q.duplicate_keys(batch).collect())


def test_stream_locate_withdraws_geocoded_rows(spark, scratch_dir):
    inputs = Inputs(spark, f"{data_root()}/odd")
    panel = valuation_panel(inputs.tax_report(), inflation_rates(inputs.cpi()))
    export = address_export(panel)
    register = G.register_sites(inputs.address_points())
    # Arrival order puts rows without a register site first, so some pids are
    # geocoded before a later batch places them through the register.
    ordered = export.orderBy(F.col("civic_number") % 2, "civic_number")
    ordered.coalesce(1).write.parquet(f"{scratch_dir}/export_all")
    rows = spark.read.parquet(f"{scratch_dir}/export_all")
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{scratch_dir}/addresses/a")
    second.write.parquet(f"{scratch_dir}/addresses/b")
    source = (spark.readStream.schema(export.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/addresses"))
    got = locate_stream(source, register, inputs.geocodes(), f"{scratch_dir}/located",
                        f"{scratch_dir}/ckpt")
    want = G.locate(export, register, inputs.geocodes())
    assert norm_rows(got.collect()) == norm_rows(want.collect())


@pytest.mark.parametrize("job, count", [
    (jobs.stream_ingest_tax_report, lambda df: df.count()),
    (jobs.stream_area_averages, lambda df: df.agg({"n": "sum"}).first()[0]),
    (jobs.stream_duplicate_keys, lambda df: df.agg({"n": "sum"}).first()[0])])
def test_streams_follow_files_that_are_replaced(spark, scratch_dir, job, count):
    tax = Inputs(spark, f"{data_root()}/odd").tax_report().where(
        "zoning_classification = 'One-Family Dwelling' and property_postal_code is not null").limit(50)
    tax = spark.createDataFrame(tax.collect(), tax.schema).where("pid is not null")

    def deliver(name, copies):
        rows = tax.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("copy")
        pq.write_table(rows.toArrow(), f"{scratch_dir}/{name}")
        return rows.count()

    first = deliver("tax_report.parquet", 2)
    assert count(job(spark, scratch_dir)) == first == count(job(spark, scratch_dir))
    again = deliver("tax_report.parquet", 3)
    assert count(job(spark, scratch_dir)) == again
    more = deliver("tax_report_late.parquet", 2)
    assert count(job(spark, scratch_dir)) == again + more


def test_alerts_are_raised_once_whatever_the_order_and_stops(spark, scratch_dir):
    source = f"{data_root()}/odd/tax_report.parquet"
    rows = [r for r in Inputs(spark, f"{data_root()}/odd").tax_report().selectExpr(
        "pid", "report_year", "current_land_value + current_improvement_value as total").collect()
        if r["pid"] is not None and (r["total"] or 0) > 0]
    totals = {}
    for r in rows:
        totals.setdefault((r["pid"], r["report_year"]), set()).add(r["total"])
    want = {}
    for (pid, year), own in totals.items():
        pairs = {(a, b) for a in own for b in totals.get((pid, year - 1), ()) if a > 2 * b or 2 * a < b}
        if pairs:
            want[pid, year] = pairs
    assert want
    for turn, order in enumerate([(0, 1, 2), (2, 0, 1)]):
        landing, staged = f"{scratch_dir}/landing{turn}", f"{scratch_dir}/staged{turn}"
        os.makedirs(landing)
        os.makedirs(staged)
        parts = land_parts(source, staged, 3)
        for part in order:  # every start takes in one more file
            os.link(parts[part], f"{landing}/{os.path.basename(parts[part])}")
            stream = tax_report_stream(spark, landing, raw_schema=spark.read.parquet(source).schema)
            found = jobs.raise_alerts(jobs.value_extremes(stream), f"{scratch_dir}/alerts{turn}",
                                      f"{scratch_dir}/checkpoint{turn}").collect()
        assert len(found) == len(want)
        assert all((r["total"], r["prev_total"]) in want[r["pid"], r["report_year"]] for r in found)
