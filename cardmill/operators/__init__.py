"""DataFrame transformations that can be chained with ``DataFrame.transform`` or called directly."""
