"""Readers for the input tables, each stored as ``<name>.parquet`` in a single folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierwise.rules import RuleBook
from tierwise.sources import schemas
from tierwise.sources.rule_tables import read_rules
from tierwise.sources.tables import FolderTable
from tierwise.standard_rules import STANDARD_RULES


@dataclass(frozen=True)
class Warehouse:
    """Profiles, activity logs and ranking rules under one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path, which is either a Parquet file or a folder of Parquet files."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the named table, inferring the schema from its files if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    @cached_property
    def rules(self) -> RuleBook:
        """The validated ranking rules."""
        return read_rules(
            self.table("metric_rules", schemas.METRIC_RULES),
            self.table("score_weights", schemas.SCORE_WEIGHTS),
            self.table("tier_rules", schemas.TIER_RULES),
        )

    @property
    def profile_table(self) -> FolderTable:
        """The daily snapshots, as a source for the publishing jobs."""
        return FolderTable(self.spark, self.path("account_profiles"), partition_by=())

    @cached_property
    def profiles(self) -> DataFrame:
        """The daily snapshots to rank, with their stored data types."""
        return self.table("account_profiles")

    @property
    def feed(self) -> DataFrame:
        """The text export of profile upserts and deletes."""
        return self.table("profile_feed", schemas.FEED)

    @property
    def accounts(self) -> DataFrame:
        """The registered accounts."""
        return self.table("accounts", schemas.ACCOUNTS)

    @property
    def sessions(self) -> DataFrame:
        """The game session log."""
        return self.table("game_sessions", schemas.SESSIONS)

    @property
    def purchases(self) -> DataFrame:
        """The purchase log."""
        return self.table("purchases", schemas.PURCHASES)

    @property
    def posts(self) -> DataFrame:
        """The forum log."""
        return self.table("forum_posts", schemas.POSTS)

    @property
    def tickets(self) -> DataFrame:
        """The support ticket log."""
        return self.table("support_tickets", schemas.TICKETS)


def load_rules(spark: SparkSession, folder: str | None) -> RuleBook:
    """Load the three rule tables in ``folder``, or return the standard rules if none is given."""
    return Warehouse(spark, folder).rules if folder else STANDARD_RULES
