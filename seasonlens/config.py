"""Business parameters shared by every job.

Seasons run from 1 September to 31 August and are named for the calendar year
they end in.  The focus product group, the customer id prefix, the contact
channels and the campaign labels are parameters so that the same jobs serve
another crop or another vendor.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Contact channels that carry campaign labels, in the column order of the log.
CHANNELS = ("visit", "phone", "services", "mail", "events", "sales_activities")

# Channel values that stand in for "no real label", as they appear after cleaning
# (spaces turned into underscores).
LABEL_PLACEHOLDERS = ("?_Keine_?", "--none--", "none")

# The same placeholders as they appear in the raw log.
RAW_PLACEHOLDERS = ("? Keine ?", "--none--", "none")

# The five campaigns of the effectiveness report: cleaned label and output column.
CAMPAIGNS = (
    ("Farm_Visit", "farm_visit"),
    ("Guided_Planting", "guided_planting"),
    ("Free_Seed_Allocation", "free_seed_allocation"),
    ("Corn_Field_Day", "corn_field_day"),
    ("Corn_silage_sampling", "corn_silage_sampling"),
)

# Lifecycle statuses in report order.
STATUSES = ("new", "retained", "regained", "churn")


@dataclass(frozen=True)
class Settings:
    focus_group: str = "Corn"
    customer_prefix: str = "NE"
    season_start_month: int = 9
    lags: int = 6
    # The campaign report looks at seasons from report_first_season on and
    # publishes KPIs from the season after it.
    report_first_season: int = 2014
    # Season that training, scoring and scaling take unless told another.
    default_season: int = 2019
    peak_threshold: float = 0.65
    phase_window: int = 2
    channels: tuple = CHANNELS
    campaigns: tuple = CAMPAIGNS
    # Boosted-tree settings of the retention model.
    trees: int = 50
    depth: int = 5
    learning_rate: float = 0.1
    selected_features: int = 50
    seed: int = 7
    extra: dict = field(default_factory=dict)

    @property
    def kpi_first_season(self) -> int:
        return self.report_first_season + 1


DEFAULT = Settings()
