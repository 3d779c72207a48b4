"""strata: warehouse jobs for a game platform, written as Spark DataFrame transforms.

Subpackages:

* ``sources``   -- reading raw tables and files, the catalog-managed warehouse
                   (partition-range replacement, compaction) and the serving store.
* ``functions`` -- column expressions: day windows, packed instants, sentinels,
                   typed JSON field extraction, text helpers.
* ``operators`` -- reusable relational building blocks: size-checked lookups,
                   first-row-per-key, referral mirroring, set membership, pairs.
* ``plans``     -- the jobs: revenue marts, first-seen tables, dimensions,
                   reconciliation, retail reports and recommenders, log checks.
* ``streaming`` -- Structured Streaming ingestion and word counts.
"""

__version__ = "0.1.0"
