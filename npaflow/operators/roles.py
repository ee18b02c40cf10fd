"""Metrics over panels whose columns have other names.

The metrics are written for a panel of banks, but they measure any lenders' or
borrowers' bad debt over time. ``PanelRoles`` says which column of a panel plays
which part:

    roles = PanelRoles(entity="branch", bad="overdue", exposure="loans", ratio="overdue_pct")
    roles.measure(yoy_change, branches)
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class PanelRoles:
    """Names of a panel's columns: when, which group, who, bad loans, all loans, and the ratio in per cent."""

    period: str = "year"
    segment: str = "bank_type"
    entity: str = "banks"
    bad: str = "gross_npas"
    exposure: str = "gross_advances"
    ratio: str = "npa_ratio"

    def measure(self, metric: Callable[..., DataFrame], panel: DataFrame, **options) -> DataFrame:
        """``metric`` over ``panel``, whose columns are named as these roles say.

        Columns without a role stay available, such as those that break ties, unless
        they bear a name that a role has in a panel of banks. The result names period,
        segment and entity as ``panel`` does; what is measured keeps the metric's names.
        An entity keeps its type, so numbers are ordered as numbers.
        """
        standard = dict(zip(astuple(self), astuple(PanelRoles())))
        others = [c for c in panel.columns if c not in standard and c not in standard.values()]
        result = metric(panel.select(*[panel[c].alias(name) for c, name in standard.items()], *others), **options)
        return result.withColumnsRenamed({standard[c]: c for c in (self.period, self.segment, self.entity)})
