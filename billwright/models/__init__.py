"""Models trained on the billing history.

Each job publishes its predictions and model to ``output`` and stores the held-out metric in the
version's record. Each model class has a ``load`` method so it can be reused to score new data.
"""
