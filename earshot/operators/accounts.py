"""Applying a batch of sign-ins to the account table.

The app handles one sign-in at a time: it looks the provider account up,
creates it from the incoming profile when it is new (provider id and email
must each stay unique), and otherwise replaces its tokens. Applied to a batch
in ``(login_at, login_id)`` order this means:

* the first accepted sign-in of a new provider account fixes its profile;
* the last sign-in with a good grant fixes its tokens;
* a sign-in is rejected when the account exists but the grant is bad, when a
  new account would lack a required field, or when its email is already held.

Everything except the unique-key decision is a join or an aggregation keyed by
provider id. The unique-key decision is a greedy matching: candidates are
edges between a provider id and an email, taken in order, and an edge is kept
when neither end is taken yet. ``accept_first_claims`` computes it in parallel
rounds: an edge that comes first at both of its ends is certainly kept; every
other edge touching a kept end is certainly dropped; repeat until no edge is
left. The first remaining edge always qualifies, so every round makes progress
and the result equals the one-at-a-time choice however long the chains of
conflicts are. Rounds are checkpointed to the shared checkpoint folder to cut
lineage; only a row count per round reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot import settings as S
from earshot.functions import columns as C
from earshot.session import checkpoint_dir

ACCOUNT_COLUMNS = ("user_id", "provider_id", "display_name", "email", "country",
                   "access_token", "refresh_token", "token_expires_at",
                   "created_at", "updated_at")
PUBLIC_COLUMNS = ("user_id", "provider_id", "display_name", "email", "country",
                  "created_at", "updated_at")

DEFAULT_ORDER = ("login_at",)


def order_key(order: tuple[str, ...] = DEFAULT_ORDER) -> Column:
    """A comparable struct giving the application order; login_id breaks ties."""
    return F.struct(*[F.col(c) for c in order], F.col("login_id").alias("login_id"))


# ---------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------
def lookup_by_provider_id(keys: DataFrame, accounts: DataFrame) -> DataFrame:
    """``keys`` plus the ``user_id`` of the account with the same provider id."""
    stored = accounts.select("provider_id", "user_id")
    # Unreadable sign-ins share a null id; a salt that matches nothing keeps them apart.
    salt = F.when(F.col("provider_id").isNull(), F.xxhash64(*keys.columns)).otherwise(F.lit(0))
    return (keys.withColumn("_salt", salt)
                .join(stored.withColumn("_salt", F.lit(0).cast("long")), ["provider_id", "_salt"], "left")
                .drop("_salt"))


def lookup_by_user_id(keys: DataFrame, accounts: DataFrame, columns=("display_name", "country")) -> DataFrame:
    """``keys`` plus ``found`` and the listed columns of the account with its user_id."""
    stored = accounts.select("user_id", F.lit(True).alias("_found"), *columns)
    return (keys.join(stored, "user_id", "left")
                .withColumn("found", F.coalesce("_found", F.lit(False)))
                .drop("_found"))


def public_profiles(accounts: DataFrame) -> DataFrame:
    """The account table without its credentials (both tokens and the expiry)."""
    return accounts.select(*PUBLIC_COLUMNS)


def email_case_collisions(accounts: DataFrame) -> DataFrame:
    """Accounts whose email equals another account's once lower-cased."""
    keyed = accounts.select("user_id", "email", F.lower("email").alias("email_key"))
    # Emails are unique, so a window partition holds only the accounts that
    # share one lower-cased email: one shuffle, no aggregate-and-join-back.
    sharing = F.count(F.lit(1)).over(Window.partitionBy("email_key"))
    return (keyed.withColumn("accounts_sharing", sharing)
                 .where(F.col("accounts_sharing") >= 2)
                 .select("user_id", "email", "email_key", "accounts_sharing"))


# ---------------------------------------------------------------------------
# The unique-key decision
# ---------------------------------------------------------------------------
def creation_candidates(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Valid sign-ins whose provider id and email are both free of stored accounts."""
    stored_ids = accounts.select("provider_id")
    stored_emails = accounts.select("email")
    return (logins.where(F.col("is_valid"))
                  .join(stored_ids, "provider_id", "left_anti")
                  .join(stored_emails, "email", "left_anti"))


def accept_first_claims(candidates: DataFrame, order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """The candidates kept when taken one at a time in order, each kept unless an
    earlier kept one has the same provider_id or the same email.

    Returns login_id, provider_id, email and the order columns.
    """
    spark = candidates.sparkSession
    checkpoint_dir(spark)
    # Only the first candidate of each (provider_id, email) pair can matter.
    edges = (candidates.select("provider_id", "email", order_key(order).alias("o"))
                       .groupBy("provider_id", "email").agg(F.min("o").alias("o")))
    remaining = edges.checkpoint(eager=True)
    kept_parts: list[DataFrame] = []
    while not remaining.isEmpty():
        first_at_id = (remaining.groupBy("provider_id")
                                .agg(F.min(F.struct("o", "email")).alias("m"))
                                .select("provider_id", F.col("m.o").alias("o"),
                                        F.col("m.email").alias("email")))
        first_at_email = remaining.groupBy("email").agg(F.min("o").alias("o"))
        kept = first_at_id.join(first_at_email, ["email", "o"]).checkpoint(eager=True)
        kept_parts.append(kept)
        remaining = (remaining.join(kept.select("provider_id"), "provider_id", "left_anti")
                              .join(kept.select("email"), "email", "left_anti")
                              .checkpoint(eager=True))
    if not kept_parts:
        kept_all = edges.where(F.lit(False))
    else:
        kept_all = kept_parts[0]
        for part in kept_parts[1:]:
            kept_all = kept_all.unionByName(part)
    return kept_all.select(F.col("o.login_id").alias("login_id"), "provider_id", "email",
                           *[F.col(f"o.{c}").alias(c) for c in order])


# ---------------------------------------------------------------------------
# The batch
# ---------------------------------------------------------------------------
@dataclass
class LoginBatch:
    """Everything applying one batch of sign-ins produces."""

    accounts: DataFrame   # the next account table
    outcomes: DataFrame   # one row per sign-in: login_id, user_id, outcome, ...
    created: DataFrame    # account rows as created, before later sign-ins
    kept_claims: DataFrame  # the sign-ins that created accounts


def audit_columns(rows: DataFrame, at: Column) -> DataFrame:
    """New account rows with their stable key and both audit times set to ``at``."""
    return rows.withColumns({"user_id": C.account_key("provider_id"),
                             "created_at": at, "updated_at": at})


def last_good_grants(logins: DataFrame) -> DataFrame:
    """Per provider id, the tokens of the last sign-in with a good grant.

    ``max`` of a struct led by the order key is an algebraic aggregate, so it
    combines map-side and a provider id with very many sign-ins costs no more
    than one row per partition in the shuffle.
    """
    good = logins.where(F.col("grant_good") & F.col("provider_id").isNotNull())
    return (good.groupBy("provider_id")
                .agg(F.max(F.struct(F.col("_o"), F.col("access_token"), F.col("refresh_token"),
                                    F.col("token_expires_at"), F.col("login_at"))).alias("g"))
                .select("provider_id",
                        F.col("g.access_token").alias("access_token"),
                        F.col("g.refresh_token").alias("refresh_token"),
                        F.col("g.token_expires_at").alias("token_expires_at"),
                        F.col("g.login_at").alias("last_good_at")))


def apply_tokens(accounts: DataFrame, grants: DataFrame) -> DataFrame:
    """Stored accounts with the tokens of their last good sign-in, profile untouched."""
    g = grants.select("provider_id",
                      F.col("access_token").alias("_at"), F.col("refresh_token").alias("_rt"),
                      F.col("token_expires_at").alias("_exp"), F.col("last_good_at").alias("_upd"))
    joined = accounts.join(g, "provider_id", "left")
    hit = F.col("_upd").isNotNull()
    return joined.select(
        "user_id", "provider_id", "display_name", "email", "country",
        F.when(hit, F.col("_at")).otherwise(F.col("access_token")).alias("access_token"),
        F.when(hit, F.col("_rt")).otherwise(F.col("refresh_token")).alias("refresh_token"),
        F.when(hit, F.col("_exp")).otherwise(F.col("token_expires_at")).alias("token_expires_at"),
        "created_at",
        F.when(hit, F.col("_upd")).otherwise(F.col("updated_at")).alias("updated_at"),
        hit.alias("_tokens_replaced"))


def apply_login_batch(accounts: DataFrame, logins: DataFrame,
                      order: tuple[str, ...] = DEFAULT_ORDER) -> LoginBatch:
    """Apply distinct, parsed and validated sign-ins to ``accounts``.

    ``logins`` needs the columns of ``sources.ingest.validate_logins``; it must
    hold one row per login_id.
    """
    # The batch is read by several branches below; checkpointing it once
    # avoids parsing the landed JSON again for each of them.
    logins = logins.withColumn("_o", order_key(order)).checkpoint(eager=True)
    kept = accept_first_claims(creation_candidates(logins, accounts), order)

    creations = kept.select(
        "provider_id", F.col("login_id").alias("_created_login_id"),
        C.account_key("provider_id").alias("_created_user_id"),
        F.col("email").alias("_created_email"),
        F.struct(*[F.col(c) for c in order], F.col("login_id").alias("login_id")).alias("_created_o"))
    stored = accounts.select("provider_id", F.col("user_id").alias("_stored_user_id"),
                             F.col("email").alias("_stored_email"))
    # One row per provider id: a single join with the sign-ins, which adaptive
    # execution can split when one provider id signs in very often.
    per_provider = stored.join(creations, "provider_id", "full")
    classified = logins.join(per_provider, "provider_id", "left")
    exists = F.col("_stored_user_id").isNotNull() | (F.col("_created_o") < F.col("_o"))
    outcome = (F.when(exists, F.when(F.col("grant_good"), F.lit(S.UPDATED))
                               .otherwise(F.lit(S.REJECTED_INVALID)))
                .when(F.col("login_id") == F.col("_created_login_id"), F.lit(S.CREATED))
                .when(~F.col("is_valid"), F.lit(S.REJECTED_INVALID))
                .otherwise(F.lit(S.REJECTED_DUPLICATE_EMAIL)))
    accepted = F.col("outcome").isin(S.CREATED, S.UPDATED)
    outcomes = (classified.withColumn("outcome", outcome)
                          .select("login_id", "login_at", "received_at", "session_token",
                                  "provider_id", "email", "outcome",
                                  F.when(accepted, F.coalesce("_stored_user_id", "_created_user_id"))
                                   .alias("user_id"),
                                  F.when(accepted, F.coalesce("_stored_email", "_created_email"))
                                   .alias("account_email")))

    created = audit_columns(
        logins.join(kept.select("login_id"), "login_id", "left_semi")
              .select("provider_id", "display_name", "email", "country", "access_token",
                      "refresh_token", "token_expires_at", "login_at"),
        F.col("login_at")).select(*ACCOUNT_COLUMNS)

    grants = last_good_grants(logins)
    stored_next = apply_tokens(accounts, grants).drop("_tokens_replaced")
    created_next = apply_tokens(created, grants).drop("_tokens_replaced")
    next_accounts = stored_next.unionByName(created_next)
    return LoginBatch(accounts=next_accounts, outcomes=outcomes, created=created, kept_claims=kept)


def update_login_tokens(accounts: DataFrame, logins: DataFrame,
                        order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """Stored accounts that have a good sign-in, with that sign-in's tokens."""
    grants = last_good_grants(logins.withColumn("_o", order_key(order)))
    return apply_tokens(accounts, grants).where(F.col("_tokens_replaced")).drop("_tokens_replaced")


def new_account_keys(logins: DataFrame, accounts: DataFrame) -> DataFrame:
    """Provider ids first seen in the batch, with their stable account key."""
    firsts = (logins.where(F.col("provider_id").isNotNull())
                    .groupBy("provider_id").agg(F.min("login_at").alias("first_login_at")))
    return (firsts.join(accounts.select("provider_id"), "provider_id", "left_anti")
                  .select("provider_id", C.account_key("provider_id").alias("user_id"),
                          "first_login_at"))


def session_claims(outcomes: DataFrame, ttl_seconds: int = S.SESSION_TTL_SECONDS) -> DataFrame:
    """One app session per accepted sign-in, with the account's own claims."""
    issued = C.floor_to_second("login_at")
    return (outcomes.where(F.col("outcome").isin(S.CREATED, S.UPDATED))
                    .select("login_id", C.sha256_hex("session_token").alias("token_hash"),
                            "user_id", "provider_id", F.col("account_email").alias("email"),
                            issued.alias("issued_at"),
                            C.plus_seconds(issued, F.lit(ttl_seconds)).alias("expires_at")))


def account_changes(before: DataFrame, after: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The change feed of a batch: created accounts and accounts with new tokens."""
    old = before.select("user_id", F.lit(True).alias("_was_stored"),
                        *[F.col(c).alias(f"_old_{c}") for c in
                          ("access_token", "refresh_token", "token_expires_at", "updated_at")])
    joined = after.join(old, "user_id", "left")
    differs = F.lit(False)
    for c in ("access_token", "refresh_token", "token_expires_at", "updated_at"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (F.when(F.col("_was_stored").isNull(), F.lit("created"))
               .when(differs, F.lit("tokens_updated")))
    counts = (outcomes.where(F.col("outcome").isin(S.CREATED, S.UPDATED))
                      .groupBy("user_id").agg(F.count(F.lit(1)).alias("logins")))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
                  .join(counts, "user_id", "left")
                  .select("user_id", "change", F.coalesce("logins", F.lit(0)).alias("logins"),
                          "updated_at"))


def email_conflicts(outcomes: DataFrame, accounts: DataFrame, kept: DataFrame) -> DataFrame:
    """For each sign-in refused for a taken email, the account holding that email."""
    rejected = outcomes.where(F.col("outcome") == S.REJECTED_DUPLICATE_EMAIL)
    stored = accounts.select("email", F.col("user_id").alias("_stored_holder"))
    created = kept.select("email", C.account_key("provider_id").alias("_created_holder"))
    joined = rejected.join(stored, "email", "left").join(created, "email", "left")
    return joined.select("login_id", "provider_id", "email",
                         F.coalesce("_stored_holder", "_created_holder").alias("holder_user_id"),
                         F.col("_stored_holder").isNotNull().alias("holder_is_stored"))


def profile_drift(accounts: DataFrame, logins: DataFrame,
                  order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """Stored accounts whose latest readable provider profile differs from the stored one."""
    latest = (logins.where(F.col("profile_ok") & F.col("provider_id").isNotNull())
                    .groupBy("provider_id")
                    .agg(F.max(F.struct(order_key(order).alias("o"), F.col("login_id"),
                                        F.col("display_name"), F.col("email"),
                                        F.col("country"))).alias("p")))
    joined = accounts.join(latest, "provider_id")
    fields = ("display_name", "email", "country")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col(f"p.{f}")), F.lit(f)) for f in fields]))
    return (joined.select("user_id", F.col("p.login_id").alias("login_id"),
                          changed.alias("changed_fields"))
                  .where(F.size("changed_fields") > 0))
