"""Tests that a large input partition is never hash-aggregated or sorted in a single task."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.compare import rows
from tests.support.rows import line, make_line_df, make_raw_line, make_raw_df
from tillroll.operators import cleaning

MANY, DISTINCT = 520_000, 510_000


def make_repeated_rows(template_df, num_rows=MANY, num_invoices=DISTINCT):
    """Return one partition of ``num_rows`` row copies with ``num_invoices`` distinct invoices."""
    ids_df = template_df.sparkSession.range(num_rows, numPartitions=1)
    repeated_df = ids_df.crossJoin(F.broadcast(template_df))
    return repeated_df.withColumn(
        "invoice_no", (F.col("id") % num_invoices).cast("string")
    ).drop("id")


@pytest.fixture
def steps_of(capsys):
    def get_plan_operators(df) -> list[str]:
        """Return the physical plan's Exchange and HashAggregate operators in bottom-up order."""
        df.explain("formatted")
        return re.findall(
            r"(?m)^\(\d+\) (Exchange|HashAggregate)", capsys.readouterr().out
        )

    return get_plan_operators


def test_dedupe_repartitions_large_input_before_aggregating(spark, steps_of):
    deduped_df = cleaning.dedupe_lines(
        make_repeated_rows(make_line_df(spark, [line()]))
    )
    assert steps_of(deduped_df) == ["Exchange", "HashAggregate", "HashAggregate"]
    assert deduped_df.count() == DISTINCT


def test_dedupe_preaggregates_skewed_duplicates_before_final_shuffle(spark, steps_of):
    invoice_no = F.when(F.col("id") < 10, F.col("id")).alias("invoice.no")
    price = F.when(F.col("id") % 2 == 0, F.lit(0.0)).otherwise(-0.0).alias("unit_price")
    deduped_df = cleaning.dedupe_lines(spark.range(2_000_000).select(invoice_no, price))
    assert steps_of(deduped_df) == [
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert deduped_df.count() == 11


def test_cleaning_repartitions_large_input_before_deduplicating(spark, steps_of):
    unnormalized_df = make_raw_df(
        spark, [make_raw_line(invoice_no=" 7", description="mug")]
    )
    cleaned_df = cleaning.clean_lines(
        make_repeated_rows(make_raw_df(spark, [make_raw_line()])).union(unnormalized_df)
    )
    assert steps_of(cleaned_df) == ["Exchange", "HashAggregate", "HashAggregate"]
    assert cleaned_df.count() == DISTINCT
