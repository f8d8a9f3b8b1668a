(SELECT *,
   CAST(least(floor(elapsed_seconds / 86400), business_days) * 86400
        + elapsed_seconds % 86400 AS BIGINT) AS turnaround_seconds
 FROM (SELECT *,
         CAST(epoch(last_sent) - epoch(first_sent) AS BIGINT) AS elapsed_seconds,
         CAST((5 * floor(_n1 / 7.0) + least(((_n1 % 7) + 7) % 7, 5))
              - (5 * floor(_n0 / 7.0) + least(((_n0 % 7) + 7) % 7, 5)) AS INTEGER) AS business_days
       FROM (SELECT *,
               date_diff('day', DATE '1970-01-05', CAST(first_sent AS DATE)) AS _n0,
               date_diff('day', DATE '1970-01-05', CAST(last_sent AS DATE)) AS _n1
             FROM __rel__)))
