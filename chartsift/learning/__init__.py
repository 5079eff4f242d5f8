"""Machine learning models that fill gaps in the dictionary, tags or billing data.

Each model is trained on rows before a cutoff date and evaluated on later rows. A job saves its
``model``, runs inference with the saved copy, and writes its ``scores`` and ``quality`` metrics.
"""
