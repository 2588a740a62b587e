"""Models fitted to the trip facts: tariffs, tips, durations, locations, demand and anomalies.

Every model pre-aggregates the trips into sums or weighted cells, so that no solver iterates over individual trips.
"""
