"""chalut: a Spark-native dimensional analytics library for fisheries records.

Nested source records (vessels, licences, trips, catches, grid cells) are
flattened into checked staging tables, modelled as a star-schema warehouse,
rolled up into trip marts and summarised as report indicators. Every step is
a lazy DataFrame transformation; nothing in a data path collects rows to the
Spark driver.
"""

from chalut.session import build_session

__all__ = ["build_session"]
