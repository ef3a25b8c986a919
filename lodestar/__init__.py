"""lodestar: distinct-buyer product popularity and k-center clustering with outliers on Spark.

Every operator is a function from DataFrames to DataFrames, planned by Catalyst. Python runs
only inside grouped Arrow kernels whose group size is checked first, with an all-Spark path
for groups beyond the bound.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]


def _ship_with_tasks() -> None:
    """Run from a source checkout (not installed), send the package's code with each task
    so Python workers need not import it from disk."""
    import sys
    import sysconfig

    here = __file__
    installed = any(here.startswith(p) for p in {sysconfig.get_paths()["purelib"], sysconfig.get_paths()["platlib"]})
    if installed:
        return
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
