"""Everything the app holds about an account, gathered, and erased once the account is gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions import columns as C

# The tables with records of users, with the time that dates them.
DATED_BY = {"accounts": "updated_at", "token_grants": "fetched_at", "auth_sessions": "issued_at",
            "provider_responses": "requested_at", "plays": "played_at", "chat_messages": "sent_at",
            "login_events": "login_at", "api_requests": "request_at"}
CREDENTIALS = {"access_token", "refresh_token", "session_token", "grant_json", "auth_header"}
SHARDS = 256
# One user may have a large part of all plays, so the plays of every user are dealt into so many slices.
SLICES = 8
_EXPORT = "user_id string, source string, record_id string, recorded_at timestamp, record string, shard int"


def _record(source: str, table: DataFrame) -> Column:
    """The columns that are not told otherwise, as JSON with nulls and exact UTC times, without credentials."""
    hidden = CREDENTIALS | {"user_id", "slice", table.columns[0], DATED_BY[source]} | ({"body"} if source == "token_grants" else set())
    times = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    return F.to_json(F.struct(*(name for name in table.columns if name not in hidden)),
                     {"ignoreNullFields": "false", "timestampFormat": times, "timeZone": "UTC"})


def _with_owner(tables: dict[str, DataFrame], source: str, provider_ids: DataFrame | None = None) -> DataFrame:
    """A table with the ``owner`` of each record: by user, by session for requests, by provider id for sign-ins."""
    table = tables[source]
    if source == "api_requests":
        sessions = tables["auth_sessions"].select(F.col("token_hash").alias("hash"), F.col("user_id").alias("owner"))
        # Requests without a token have nothing to join by.
        known = table.withColumn("hash", C.bearer_token_hash("auth_header")).where("hash is not null")
        return known.join(sessions.distinct(), "hash").drop("hash")
    if source == "login_events":
        owners = tables["accounts"].select("provider_id", F.col("user_id").alias("owner"))
        return table.join(provider_ids.join(owners, "provider_id").select("login_id", "owner"), "login_id")
    return table.withColumn("owner", F.col("user_id"))


def distinct_in_slices(table: DataFrame) -> DataFrame:
    """One row per record of a table with copies, dealt by user and ``slice``.

    Copies have the same user and slice, so one shuffle serves to collapse them and to find their accounts.
    """
    part = F.pmod(F.xxhash64(table.columns[0]), F.lit(SLICES)).cast("int")
    return table.withColumn("slice", part).repartition("user_id", "slice").distinct()


def account_records(tables: dict[str, DataFrame], provider_ids: DataFrame) -> DataFrame:
    """One row per stored account and record about it: user_id, source, record_id, recorded_at, record.

    ``tables`` holds the tables of ``DATED_BY`` with one row per record, also as of
    ``distinct_in_slices``, and ``provider_ids`` the ``provider_id`` of each ``login_id``.
    """
    accounts, found = tables["accounts"].select(F.col("user_id").alias("owner")), None
    sliced = accounts.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    for source, dated_by in DATED_BY.items():
        table = tables[source]
        owned = _with_owner(tables, source, provider_ids)
        owned = owned.join(sliced, ["owner", "slice"]) if "slice" in table.columns else owned.join(accounts, "owner")
        rows = owned.select(
            "owner", F.lit(source).alias("source"), F.col(table.columns[0]).cast("string").alias("record_id"),
            F.col(dated_by).alias("recorded_at"), _record(source, table).alias("record"))
        found = rows if found is None else found.unionByName(rows)
    return found.withColumnRenamed("owner", "user_id")


def _shard(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(SHARDS)).cast("int")


def write_records(records: DataFrame, path: str) -> None:
    """Write records so that one account's can be read alone.

    Accounts are dealt over ``SHARDS`` folders. Inside, rows are in order of the
    account, whose few files can be told by their statistics. A shard that is too large
    for one task is split over several, and so is an account with very many records.
    Dealing by ranges instead would make all records twice, the first time to find the bounds.
    """
    (records.withColumn("shard", _shard(F.col("user_id")))
            .hint("rebalance", SHARDS, F.col("shard")).sortWithinPartitions("shard", "user_id", "source", "record_id")
            .write.partitionBy("shard").parquet(path))


def read_records(spark: SparkSession, path: str, user_id: str | None = None) -> DataFrame:
    """The written records of one account, or of all."""
    records = spark.read.schema(_EXPORT).parquet(path)
    if user_id is not None:
        shard = spark.range(1).select(_shard(F.lit(user_id))).first()[0]
        records = records.where((F.col("shard") == shard) & (F.col("user_id") == user_id))
    return records.drop("shard")


# The tables whose records of departed users are erased.
ERASED = ("auth_sessions", "token_grants", "provider_responses", "plays", "chat_messages", "api_requests")


def departed_records(tables: dict[str, DataFrame]) -> DataFrame:
    """``source``, ``record_id`` and ``user_id`` of every record whose account no longer exists.

    Sign-ins stay, as one may create the account anew. ``tables`` may hold copies.
    """
    accounts, found = tables["accounts"].select(F.col("user_id").alias("owner")), None
    for source in ERASED:
        rows = _with_owner(tables, source).select(
            F.lit(source).alias("source"), F.col(tables[source].columns[0]).cast("string").alias("record_id"), "owner")
        rows = rows.where("owner is not null").distinct().join(accounts, "owner", "left_anti")
        found = rows if found is None else found.unionByName(rows)
    return found.select("source", "record_id", F.col("owner").alias("user_id"))


def without_records(table: DataFrame, source: str, removed: DataFrame) -> DataFrame:
    """A table without the removed records; all other rows stay, copies included."""
    gone = removed.where(F.col("source") == source).select(F.col("record_id").cast(table.schema[0].dataType).alias("gone"))
    return table.join(gone, F.col(table.columns[0]) == F.col("gone"), "left_anti")
