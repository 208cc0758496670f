"""rollcall: keep roster tables in step with a directory snapshot, as Spark jobs.

The library expands mailing-list memberships, cleans contact fields, matches people
across tables under several alternative rules and reconciles roster snapshots
(insert, enrich, rename, reactivate, soft-delete), together with the table-level
helpers around that job: declared-schema reads, snapshot publishing, XML loading
and export, error buckets, keyed change logs and column encryption.

Every operator is a function from DataFrames to DataFrames (or Columns to Columns)
so Catalyst plans the whole job; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
