"""Panel analytics on Spark: the cohort report and the mapping audit of a
survey panel, built from DataFrame operators.

Subpackages: ``sources`` (tables, CSV, JDBC, sinks), ``functions`` (column
expressions), ``operators`` (joins and aggregates), ``plans`` (the two
pipelines and meter jobs) and ``streaming`` (incremental jobs). ``jobs``
holds one runnable function per job.
"""

from panelcraft.config import AuditConfig, CohortConfig, CutoffRule, MeterFilter
from panelcraft.sources.tables import PanelTables

__all__ = ["AuditConfig", "CohortConfig", "CutoffRule", "MeterFilter", "PanelTables"]
