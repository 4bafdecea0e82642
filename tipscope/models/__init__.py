"""Models for estimation and prediction.

Every model first aggregates the trips into counts and sums. Fitting iterates over those aggregates, never over trips.
"""
