"""The jobs on Structured Streaming: checkpointed, restartable, equal to their batch form.

Three building blocks:

* native state (``dropDuplicates``, streaming aggregates) for repeats and totals;
* ``foreachBatch`` steps that reuse the batch operators on each micro-batch, carrying
  event-time progress from earlier batches and writing every output keyed by batch id,
  so a replayed batch overwrites its own output instead of adding to it;
* ``applyInPandasWithState`` for a caller's state per key, and for windows that a clock closes.
"""
