"""Run parameters of the cohort report and the mapping audit.

Every constant the two pipelines depend on lives here, in frozen dataclasses,
so a run is fully described by its config and never reads the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The seven weekly recruitment surveys whose invitations define the cohort.
RECRUITMENT_SURVEYS = (
    "RKT_720533_BR_m_weekly_recruitment_V2",
    "RKT_720533_MX_m_weekly_recruitment_V2",
    "RKT_720533_PE_m_weekly_recruitment_V3",
    "RKT_720533_CO_m_weekly_recruitment_V3",
    "RKT_720533_AR_m_weekly_recruitment_V3",
    "RKT_720533_ES_m_weekly_recruitment_V3",
    "RKT_720533_MX_m_weekly_recruitment_V3_AB",
)

# The A/B test survey among them; it has its own cutoff and test-arm flag.
AB_SURVEY = "RKT_720533_MX_m_weekly_recruitment_V3_AB"

# The standard survey of the same country, which the A/B survey is compared with.
STANDARD_SURVEY = "RKT_720533_MX_m_weekly_recruitment_V2"

# Participation outcomes that count as an activation.
ACTIVATION_SUBTYPES = ("CO_0", "CO_1", "CO_2", "CO_3")

# Profile attribute ids: the first group is reported as pv_valor, the second as sel.
MAIN_ATTRIBUTE_IDS = (61001201, 61001388, 61001512, 61001790)
SEL_ATTRIBUTE_IDS = (70220113, 70220548, 70221006, 70221417, 70221999)

# Mail project tags of the recruitment mailings.
RECRUITMENT_PROJECTS = (
    "3f9c1a7be2d04c55",
    "a07e5d21c9b8f613",
    "5b2d9e0f7a6c4418",
    "c81f4a3d0e9b7265",
    "0d6e8b2a5f1c9347",
    "e4a90c7d3b2f5186",
)

# Countries that have a first-level region lookup.
REGION_COUNTRIES = ("CL", "BR", "AR", "ES", "MX")

# Event type codes of the member event log.
INVITATION = 20
PARTICIPATION = 21

# Member status codes.
STATUS_ACTIVE = 70
STATUS_FROZEN = 81

# Age bands: lower edges and labels; ages under the first edge get no band.
AGE_EDGES = (16, 25, 35, 45, 55, 65)
AGE_LABELS = ("16_24", "25_34", "35_44", "45_54", "55_64", "65+")

# Seniority classes by tenure in months: under 4 is 1, 4-11 is 2, 12-35 is 3,
# 36-71 is 4 and 72 or more is 5.
SENIORITY_EDGES = (4, 12, 36, 72)
SENIORITY_LABELS = (1, 2, 3, 4, 5)

# Android API level -> Android version name; levels under 28 are "Other".
ANDROID_VERSIONS = ((31, "12"), (30, "11"), (29, "10"), (28, "9"))
ANDROID_OTHER_BELOW = 28


@dataclass(frozen=True)
class CutoffRule:
    """One line of the install / login cutoff rule.

    A rule matches a row when its country list (if any) contains the member's
    country and its survey (if any) equals the invitation's survey.
    """

    cutoff: dt.datetime
    countries: tuple[str, ...] | None = None
    survey: str | None = None


# First match wins: country group AR/PE/CO/ES, then the A/B survey, then MX/BR.
DEFAULT_CUTOFFS = (
    CutoffRule(dt.datetime(2022, 3, 27, 0, 0, 1), countries=("AR", "PE", "CO", "ES")),
    CutoffRule(dt.datetime(2022, 5, 16, 0, 0, 1), survey=AB_SURVEY),
    CutoffRule(dt.datetime(2022, 3, 2, 0, 0, 1), countries=("MX", "BR")),
)


@dataclass(frozen=True)
class MeterFilter:
    """Which meter activity rows count towards device activity."""

    after_date_key: int = 20220301
    activity_type: str = "all"
    device_type: str = "smartphone"


@dataclass(frozen=True)
class CohortConfig:
    """Parameters of the cohort report."""

    as_of: dt.date = dt.date(2022, 6, 1)
    surveys: tuple[str, ...] = RECRUITMENT_SURVEYS
    ab_survey: str = AB_SURVEY
    activation_subtypes: tuple[str, ...] = ACTIVATION_SUBTYPES
    main_attribute_ids: tuple[int, ...] = MAIN_ATTRIBUTE_IDS
    sel_attribute_ids: tuple[int, ...] = SEL_ATTRIBUTE_IDS
    cutoffs: tuple[CutoffRule, ...] = DEFAULT_CUTOFFS
    launch_cutoff: dt.datetime = dt.datetime(2022, 3, 2, 0, 3, 15)
    meter: MeterFilter = field(default_factory=MeterFilter)
    activity_start: dt.date = dt.date(2022, 3, 1)
    activity_days: int = 61
    projects: tuple[str, ...] = RECRUITMENT_PROJECTS
    region_countries: tuple[str, ...] = REGION_COUNTRIES
    invite_date: dt.date = dt.date(2022, 3, 2)

@dataclass(frozen=True)
class AuditConfig:
    """Parameters of the mapping audit.

    The scope selects campaigns that recruited members of ``status`` in
    ``country`` who registered within ``lookback_months`` before ``as_of``.
    """

    as_of: dt.datetime = dt.datetime(2022, 6, 1, 0, 0, 0)
    status: int = STATUS_ACTIVE
    country: str | None = "ES"
    title_pattern: str = "FIRST_ACTIVITY%"
    lookback_months: int = 1
    expected_panel: str = "panel_esp"
    reference_var: str | None = None
    run_date: dt.date = dt.date(2022, 6, 1)
