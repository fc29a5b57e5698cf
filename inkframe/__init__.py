"""inkframe: pen-stroke capture, recognition and corpus analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``.  Strokes are processed in parallel across ``stroke_id``;
the order-dependent steps of one stroke (smoothing, thinning, direction labels)
run on that stroke's packed point array inside the JVM.
"""

from inkframe.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
