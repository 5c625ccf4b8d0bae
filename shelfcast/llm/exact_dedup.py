"""Streaming exact deduplication of a growing corpus, with on-disk state that never expires."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import text_or_empty, flatten_row_and_result
from shelfcast.llm.locators import (
    LOCATOR,
    attach_locators,
    locator,
    filter_by_locators,
    exclude_by_locators,
)
from shelfcast.operators.skew import salted_lookup
from shelfcast.session import STATE_ON_DISK, configured
from shelfcast.sources.storage import (
    AtomicFolder,
    literal_path,
    materialise,
    empty_dataframe,
    new_scratch_path,
)
from shelfcast.streaming.sources import to_glob_pattern

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_INPUT_SCHEMA = f"digest binary, doc_id bigint, locator {LOCATOR}, batch bigint"
_CHANGE_SCHEMA = (
    f"digest binary, locator {LOCATOR}, original {LOCATOR},"
    f" keeper struct<doc_id bigint, locator {LOCATOR}>, group_size bigint"
)
_COLLISION_SCHEMA = f"digest binary, locator {LOCATOR}, text string"
_ROWS_PER_SHARD = 1000


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes."""
    return F.unhex(F.sha2(text, 256))


class DedupStream:
    """Incrementally finds duplicate texts in the Parquet file or folder ``source``.

    For each digest, RocksDB stores the id and locator (file and row) of the row to keep, the
    locator of the first occurrence, and the row count. The state holds no text and never expires. A
    document with a known digest is compared byte for byte with the first occurrence, so a hash
    collision never merges different texts. Source files must therefore not be moved or modified.

    Progress is checkpointed in the shared ``folder``; after any failure, call ``catch_up`` again.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._digest = digest
        self._arrivals = AtomicFolder(spark, f"{folder}/arrivals")
        self._changes = AtomicFolder(spark, f"{folder}/changes")
        self._collisions = AtomicFolder(spark, f"{folder}/collisions")

    def catch_up(self) -> None:
        """Ingest the files added since the last call."""
        reader = self._spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup=True
        )
        docs = reader.schema(_DOCUMENT_SCHEMA).parquet(to_glob_pattern(self._source))
        digest = self._digest(text_or_empty()).alias("digest")
        digests = docs.select(digest, "doc_id", locator(docs))
        self._drain("digests", digests, self._log_arrivals)

        arrivals = self._spark.readStream.schema(_INPUT_SCHEMA).parquet(
            self._arrivals.child("batch-*")
        )
        # Partial aggregation reduces a large group to a few rows before it reaches the state store.
        original = F.min(F.struct("batch", "locator"))["locator"].alias("original")
        state = arrivals.groupBy("digest").agg(original, *_group_aggregates())
        changes = state.unionByName(
            arrivals.select("digest", "locator"), allowMissingColumns=True
        )
        self._drain("state", changes, self._log_changes)

    def verdicts(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, digest, locator`` for every ingested row.

        Each duplicate group keeps exactly one row, the one with the largest id. Null ids sort
        lowest, and ties go to the largest locator. Null text is treated as empty. Texts are
        compared in full, and other columns are not read.
        """
        collisions = self._read(self._collisions, _COLLISION_SCHEMA).distinct()
        colliding_digests = collisions.select("digest").distinct()
        # Rows that differ from their digest's first occurrence are grouped by their full text.
        members = (
            self._read(self._arrivals, _INPUT_SCHEMA)
            .join(collisions.drop("digest"), "locator", "left")
            .withColumn("variant", F.coalesce(F.concat(F.lit("="), "text"), F.lit("")))
        )
        regrouped = (
            members.join(colliding_digests, "digest", "semi")
            .groupBy("digest", "variant")
            .agg(*_group_aggregates())
        )
        groups = (
            self._read(self._changes, _CHANGE_SCHEMA)
            .filter(F.col("group_size").isNotNull())
            .groupBy("digest", F.lit("").alias("variant"))
            .agg(
                F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
            )
            .join(colliding_digests, "digest", "anti")
            .unionByName(regrouped)
        )
        joined = salted_lookup(
            members, groups, ["digest", "variant"], "locator", _ROWS_PER_SHARD
        )
        return joined.select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("keeper.locator") == F.col("locator")).alias("kept"),
            "digest",
            "locator",
        )

    def _drain(
        self, name: str, df: DataFrame, sink: Callable[[DataFrame, int], None]
    ) -> None:
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(sink)
            .trigger(availableNow=True)
        )
        with configured(self._spark, STATE_ON_DISK):
            query = writer.start(
                checkpointLocation=f"{self._folder}/checkpoints/{name}"
            )
        query.awaitTermination()

    def _log_arrivals(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._arrivals.has(_batch_name(batch_id)):
            self._arrivals.add(
                _batch_name(batch_id),
                batch_df.withColumn("batch", F.lit(batch_id).cast("long")),
            )

    def _log_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        name = _batch_name(batch_id)
        if self._changes.has(name):
            # A replayed batch must be recomputed for the state store to commit.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._changes.add(name, batch_df)
        if not self._collisions.has(name):
            changes = self._spark.read.schema(_CHANGE_SCHEMA).parquet(
                self._changes.child(name)
            )
            self._collisions.add(name, self._find_collisions(changes))

    def _find_collisions(self, changes: DataFrame) -> DataFrame:
        """Return the rows in a batch whose text differs from their digest's first occurrence."""
        duplicate_groups = changes.filter("group_size > 1").select("digest", "original")
        arrivals = changes.filter("group_size IS NULL").select("digest", "locator")
        # Each digest has one first occurrence, so joining on locator avoids hot keys.
        first_locators = changes.filter("group_size IS NOT NULL").selectExpr(
            "original AS locator"
        )
        candidates = arrivals.join(first_locators, "locator", "anti").withColumn(
            "is_first", F.lit(False)
        )
        references = duplicate_groups.selectExpr(
            "digest", "original AS locator", "true AS is_first"
        )
        texts = self._fetch(materialise(references.unionByName(candidates)))
        reference_texts = texts.filter("is_first").selectExpr(
            "digest", "text AS original"
        )
        candidate_texts = texts.filter("NOT is_first")
        pairs = salted_lookup(
            candidate_texts, reference_texts, ["digest"], "locator", _ROWS_PER_SHARD
        )
        return pairs.filter("text != original").select("digest", "locator", "text")

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the texts at ``locators``, scanning only the referenced files."""
        files = [
            file for (file,) in locators.select("locator.file").distinct().collect()
        ]
        if not files:
            return empty_dataframe(
                self._spark, f"{_COLLISION_SCHEMA}, is_first boolean"
            )
        docs = self._spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            *map(literal_path, map(unquote, files))
        )
        texts = docs.select(locator(docs), text_or_empty().alias("text"))
        fetched = filter_by_locators(texts, locators.drop("digest"))
        fetched = materialise(fetched.withColumn("digest", self._digest(F.col("text"))))
        if missing := locators.join(fetched, ["locator", "digest"], "anti").first():
            raise OSError(f"{missing.locator.file} has changed since it was taken in")
        return fetched

    def _read(self, log: AtomicFolder, schema: str) -> DataFrame:
        if not log.names():
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*map(log.child, log.names()))


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row; see ``DedupStream.verdicts``.

    Rows read directly from Parquet are streamed in place. Other inputs are first written to shared
    scratch storage to obtain locators. Empty input produces empty output. Existing columns are
    preserved unless an added column has the same name.
    """
    located, verdicts = _run_dedup_stream(docs)
    duplicates = materialise(verdicts.filter("group_size > 1").drop("doc_id", "digest"))
    duplicate_rows = filter_by_locators(located, duplicates.select("locator")).join(
        duplicates, "locator"
    )
    all_rows = duplicate_rows.unionByName(
        exclude_by_locators(located, duplicates), allowMissingColumns=True
    )
    result = F.struct(
        F.coalesce("keep_id", "row.doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
    )
    return flatten_row_and_result(all_rows, result)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with only the input columns.

    Rows are filtered during the scan; only duplicate texts are shuffled, for comparison.
    """
    located, verdicts = _run_dedup_stream(docs)
    return exclude_by_locators(located, verdicts.filter("NOT kept")).select("row.*")


def _run_dedup_stream(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run a new stream over ``docs``; return each ``row`` with its ``locator``, and the verdicts."""
    source, located = attach_locators(docs)
    stream = DedupStream(
        docs.sparkSession, source, new_scratch_path(docs.sparkSession, "dedup")
    )
    stream.catch_up()
    return located, stream.verdicts()


def _group_aggregates() -> list[Column]:
    return [
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
        F.count("*").alias("group_size"),
    ]


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010}"
