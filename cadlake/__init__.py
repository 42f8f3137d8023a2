"""cadlake: Spark jobs for a monthly open company-registry snapshot.

The package reads the registry's zipped, headerless, ``;``-separated Latin-1
dumps in parallel, lands them as an all-text bronze layer, cleans them into
typed silver tables, joins companies to their branches into a gold table and
answers share-capital questions over it (headline figures, filtered slices,
yearly counts, size bands, top-k rankings).  It also maintains a keyed
accounts table with batch and streaming jobs (validation, insert-if-absent,
erasure).

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function so that Catalyst plans the whole job; Python runs inside tasks only
where archives are decoded.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
