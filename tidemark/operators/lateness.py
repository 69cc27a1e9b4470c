"""Event-time lateness in batch: on time, late but accepted, or excluded.

The rules are those of a bounded-out-of-orderness watermark evaluated after every
row.  Let ``hi`` be the greatest event time among strictly earlier arrivals (any key)
and ``d`` the delay.  For one of a row's windows ``[start, end)``:

* on time  when ``hi`` is null or ``hi < end + d``;
* late     when ``end + d <= hi < end + d + lateness`` (the window fires again);
* excluded when ``hi >= end + d + lateness``.

A row excluded from its latest window is excluded from all of them and is the side
output.  Sliding windows are handled as ``size / slide`` consecutive windows per row;
because lateness is judged against window ends, a row's windows split into a prefix
of excluded, then late, then on-time windows, so two counts describe a row fully.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.operators.windows import floor_to


def window_plan(ts: Column, hi: Column, size_us: int, slide_us: int, delay_us: int,
                lateness_us: int) -> Column:
    """Struct describing a row's windows: ``pane`` (start of its slide-long pane, in
    microseconds), ``n`` windows in total, ``n_excluded`` leading excluded windows and
    ``n_not_on_time`` leading windows that are excluded or late.  Window ``j`` (0 is the
    earliest) ends at ``pane + (j + 1) * slide``.
    """
    m = size_us // slide_us
    pane = floor_to(F.unix_micros(ts), slide_us)
    first_end = pane + slide_us
    hi_us = F.unix_micros(hi)

    def leading(threshold_us: int) -> Column:
        # Windows j with end_j <= hi - threshold, i.e. j <= (hi - threshold - first_end) / slide.
        diff = hi_us - threshold_us - first_end
        cnt = (diff - F.pmod(diff, F.lit(slide_us))) / slide_us + 1
        return F.when(hi.isNull(), F.lit(0)).otherwise(
            F.least(F.lit(m), F.greatest(F.lit(0), cnt.cast("int"))))

    return F.struct(pane.alias("pane"), F.lit(m).alias("n"),
                    leading(delay_us + lateness_us).alias("n_excluded"),
                    leading(delay_us).alias("n_not_on_time"))


def window_start_us(pane: Column, j: Column, size_us: int, slide_us: int) -> Column:
    return pane + (j + 1) * slide_us - size_us
