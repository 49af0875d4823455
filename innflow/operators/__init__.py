"""DataFrame-to-DataFrame transformations that neither modify tables nor send data externally.

``sizing``, ``skew``, ``ordering``, ``versions`` and ``components`` provide the patterns that keep
the other operators distributed across the cluster when keys are heavily skewed.
"""
