"""Invoice-triage analytics on Spark.

Cleans localized invoice sheets, builds per company-code and debtor history,
applies a priority-ordered business-rule cascade, combines it with model
class probabilities, evaluates and ranks the results, mines significant
patterns and turns reviewer feedback into reports.
"""
