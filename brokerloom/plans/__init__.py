"""Reports, segments and audits, implemented as DataFrame transformations.

They do not publish output, but those that detect hot keys or materialize intermediate results run Spark jobs eagerly.
"""
