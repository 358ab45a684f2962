"""Token totals by source, language and tokenizer version, kept up to date by changes.

Totals are sums, so a change needs no second look at the corpus: an insert
adds a document and its tokens, a delete takes them away, and a revised
count adds the difference. Each batch of changes is summed to one small table
and committed under its name; a batch committed before is left alone, so a
repeated or resumed run counts nothing twice. The totals are the sum of all
committed batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import slices
from shoplens.llm.tokens import encoder, share_tokenizer
from shoplens.sources.files import write_table

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``tokens``: the text's exact count (null text: 0)."""
    docs = docs.drop("tokens")
    files = share_tokenizer(docs.sparkSession, tokenizer_dir)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(files.value)
        for batch in slices(batches):
            tokens = pa.array([len(encode(t)) if t else 0 for t in batch["text"].to_pylist()], pa.int64())
            batch = batch.remove_column(batch.schema.get_field_index("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], [*batch.schema.names, "tokens"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(count, f"{columns}, tokens long")


def signed_totals(changes: DataFrame) -> DataFrame:
    """The changes summed by group: ``documents`` and ``tokens``, both signed.

    A change has the group columns, ``old_tokens`` (null for an insert) and
    ``new_tokens`` (null for a delete); with both set it revises a count, and
    with neither it changes nothing. Null groups are groups of their own.
    """
    documents = F.col("new_tokens").isNotNull().cast("long") - F.col("old_tokens").isNotNull().cast("long")
    tokens = F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))
    return changes.groupBy(*GROUP).agg(F.sum(documents).alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Commit the changes as ``batch``; false, and no work done, if that batch is committed already.

    The batch appears under ``store`` in one rename. Of two runs that commit
    the same batch at once, one succeeds and the other finds it there.
    """
    try:
        write_table(signed_totals(changes).coalesce(1), f"{store}/batch={batch}")
    except FileExistsError:
        return False
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of every group that still has documents, over all committed batches (none: no rows)."""
    try:
        batches = spark.read.parquet(f"{store}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        batches = spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
    totals = batches.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")
