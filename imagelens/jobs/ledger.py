"""Persist the processing ledger and merge new arrivals into it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from imagelens.operators import ledger as rules
from imagelens.plans.joins import lookup
from imagelens.plans.lineage import materialize
from imagelens.plans.parallelism import run_concurrently
from imagelens.sources.warehouse import StreamProgress, Warehouse
from imagelens.spec import CODE_VERSION

ENTRIES_TABLE = "ledger_entries"

_MERGE_KEY = ["ledger_key"]


class StoredLedger:
    """A ledger backed by an entries table, a delivery journal and a table of superseded keys.

    A merge first appends new deliveries to the journal. It then replaces the entries in a single commit that
    also records the last applied journal batch. Ledger updates are therefore atomic: if a run is interrupted,
    the next run finishes the work without counting a delivery twice.

    An entry whose key is among another entry's URIs has since been decoded, and is removed as superseded. Those
    URIs are kept as tombstones, so that a late-arriving corrupt copy of the file cannot recreate the entry.
    """

    def __init__(self, warehouse: Warehouse, initial: DataFrame) -> None:
        """Open the ledger in `warehouse`, initializing it from `initial` if it does not exist."""
        self._entries = warehouse.table(ENTRIES_TABLE)
        self._journal = warehouse.table("ledger_deliveries")
        self._claims = warehouse.table("ledger_claims")
        if not self._entries.exists:
            self._entries.replace(initial.select(*rules.LEDGER_COLUMNS))

    def read(self) -> DataFrame:
        """Return the current ledger entries."""
        return self._entries.read()

    def merge(self, arrivals: DataFrame) -> None:
        """Upsert the arrivals that have not been merged yet, without shuffling unaffected ledger rows."""
        entries = self.read()
        last_applied = self._entries.progress.batch
        last_journaled = self._journal.progress.batch
        progress = StreamProgress(last_journaled + 1)
        unseen = materialize(
            self._unseen(rules.to_deliveries(arrivals)).withColumn(
                "lot", lit(progress.batch)
            )
        )
        pending = (
            unseen
            if last_journaled == last_applied
            else unseen.unionByName(
                self._journal.read().filter(f"lot > {last_applied}")
            )
        )
        tombstones = rules.superseded_keys(pending)
        if last_applied < 0:
            tombstones = tombstones.union(
                rules.superseded_keys(rules.explode_source_uris(entries))
            )
        keys_to_drop = tombstones = materialize(tombstones.distinct())
        if self._claims.exists:
            # Only delivered keys need checking against old tombstones; other superseded entries are already removed.
            delivered_keys = pending.select(*_MERGE_KEY).distinct()
            keys_to_drop = tombstones.union(
                lookup(
                    self._claims.read(),
                    delivered_keys,
                    _MERGE_KEY,
                    "left_semi",
                    wide=True,
                )
            )
        merged, *_ = run_concurrently(
            arrivals.sparkSession,
            lambda: rules.upsert_entries(entries, pending, keys_to_drop),
            lambda: self._journal.append(unseen, progress=progress),
        )
        self._claims.append(tombstones)
        self._entries.replace(merged, progress=progress)

    def mark_current(self, keys: DataFrame) -> None:
        """Set `code_version` to the current version for the given ledger keys."""
        marked = lookup(
            self.read(),
            keys.withColumn("current", lit(CODE_VERSION)),
            _MERGE_KEY,
            "left",
            wide=True,
        )
        self._entries.replace(
            marked.withColumn("code_version", coalesce("current", "code_version")).drop(
                "current"
            )
        )

    def _unseen(self, deliveries: DataFrame) -> DataFrame:
        if not self._journal.exists:
            return deliveries
        deliveries = materialize(deliveries)
        join_keys = ["arrival_id"]
        # Looking the batch up in the journal scans one column of the journal, but does not shuffle it.
        seen = lookup(
            self._journal.read().select(*join_keys),
            deliveries,
            join_keys,
            "left_semi",
            wide=True,
        )
        return lookup(deliveries, seen, join_keys, "left_anti")
