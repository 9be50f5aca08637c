"""Clinical-trial registry analytics on Spark.

The package turns landed registry study documents into one typed, nested
``trials`` table and answers the questions a registry team asks of it:
search with composable filters and synonym-aware condition matching,
exploratory data-quality and portfolio queries, drug-programme phase
funnels, patient-to-trial candidate matching, vocabulary expansion, and
snapshot drift audits.  Every job is DataFrame / SQL composition; Python
only appears as small per-row helpers where no built-in function fits.
"""

from trialscope.schema import TRIALS_COLUMNS, TRIALS_SCHEMA

__all__ = ["TRIALS_COLUMNS", "TRIALS_SCHEMA"]
