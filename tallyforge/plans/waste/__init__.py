"""Jobs that maintain and report on the waste register."""

from tallyforge.plans.waste.codes import issue_codes
from tallyforge.plans.waste.register import merge_register, normalize_register
from tallyforge.plans.waste.reports import dashboard, pareto

__all__ = ["dashboard", "issue_codes", "merge_register", "normalize_register", "pareto"]
