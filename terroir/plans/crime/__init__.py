"""Recorded offences: yearly series, shares of the total, map colours and hotspots.

The offence table contains every geographic level, with totals stored alongside detail rows under the unit `all`.
This package never sums across levels or units, as that would double-count.
"""
