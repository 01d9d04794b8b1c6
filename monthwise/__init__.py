"""monthwise: subscription analytics on Spark.

Cleans and validates raw exports of universities, users and subscriptions,
expands each subscription term into the calendar months it touches, stores a
monthly rollup of active subscriptions and answers reporting questions from it.
Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own expressions; only the sinks and the strict loaders trigger jobs.
"""

__version__ = "0.1.0"
