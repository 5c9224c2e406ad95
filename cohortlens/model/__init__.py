"""The classifier: neural network, model bundles, distributed training, scoring and run tracking."""
