"""Gradient-boosted tree classifier: model structure, batch kernels and distributed training."""
