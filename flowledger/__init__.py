"""Build a GBP money-flow network from raw payment facts, entity exports and exchange rates."""

from flowledger.plans.build import build_warehouse
from flowledger.plans.drop import Drop
from flowledger.plans.gold import read_network
from flowledger.plans.hierarchy import refresh_hierarchy
from flowledger.plans.restatement import restate_month
from flowledger.plans.revaluation import revalue
from flowledger.reports.star_map import StarMap
from flowledger.session import build_session
from flowledger.settings import Period, Settings
from flowledger.sources.warehouse import Warehouse

__all__ = [
    "Drop",
    "Period",
    "Settings",
    "StarMap",
    "Warehouse",
    "build_session",
    "build_warehouse",
    "read_network",
    "refresh_hierarchy",
    "restate_month",
    "revalue",
]
