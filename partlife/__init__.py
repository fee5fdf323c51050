"""partlife: asset-lifecycle analytics and failure-risk prediction on Spark.

Raw field-service tables (part journeys, stock register, work orders, MTBF
records, masters and approved text mappings) are cleaned and reconciled,
turned into installation cycles and failure onsets, sampled into
point-in-time snapshots with censoring-aware labels and features, and fed to
MLlib models that rank the whole installed fleet by risk.

Subpackages
-----------
sources    typed readers and writers of the raw and derived tables
functions  column-expression helpers (text cleaning, time arithmetic, hazards)
operators  reusable DataFrame operators (as-of lookups, skew-safe prefix sums,
           global ranking, binary-classification metrics)
plans      the domain jobs, grouped by stage (cleaning, lifecycle, features,
           quality, analytics, models, scoring, survival)
streaming  incremental refresh of the analytics layer from new files
"""

from partlife.config import Settings

__all__ = ["Settings"]
