"""The conflict-event fatality analysis assembled from the operators.

:mod:`effectlab.plans.presets` holds the analysis's columns, rules and model ladders;
:mod:`effectlab.plans.study` computes and writes its stages; :mod:`effectlab.plans.queries`
exposes each report as a function of (spark, source folder).
"""
