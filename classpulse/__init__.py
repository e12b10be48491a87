"""classpulse: attendance performance analytics for scheduled classes, on Spark.

The library scores fitness-class sessions against the attendance expected for their
room, time slot and month. It cleans a versioned session export, removes rare classes
with extreme attendance by vote, fits a Poisson model as a distributed DataFrame job
(on the full sample and on 100 bootstrap resamples), checks the fit for classes it
consistently mispredicts, and publishes weekly class and instructor reports.

Every step is a ``DataFrame -> DataFrame`` function in ``classpulse.operators``; the
column expressions they share live in ``classpulse.functions``; ``classpulse.sources``
reads the inputs and writes the stored tables; ``classpulse.plans`` wires the steps
into runnable jobs and ``classpulse.streaming`` keeps derived tables current from the
export read as a stream.
"""

__version__ = "0.1.0"
