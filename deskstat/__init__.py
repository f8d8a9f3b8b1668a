"""Help-desk mailbox analytics on Spark.

Turns exported shared-mailbox items into cleaned, classified message rows and
builds the yearly service report (volumes, follow-ups, direct-reply share,
weekend-adjusted turnaround, media histogram, workload by business area and
month) as DataFrame transformations that run the same on one mailbox or on a
cluster.
"""

__version__ = "0.1.0"
