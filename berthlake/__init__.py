"""berthlake: port-call and cargo statistics on Spark.

Turns yearly archives of port statistics into a landing layer of raw
batches, a trusted layer of all-string tables with fixed column contracts,
and typed berthing and cargo fact tables partitioned by year and month.
On top of the trusted tables it offers reports on tonnage, berth occupancy,
waiting and stay times, vessels, the port network and data quality.

Column helpers live in :mod:`berthlake.functions`, table readers and file
layout in :mod:`berthlake.sources`, DataFrame operators in
:mod:`berthlake.operators`, jobs that read and write the lake in
:mod:`berthlake.plans`, and incremental jobs in :mod:`berthlake.streaming`.
"""

__version__ = "0.1.0"
