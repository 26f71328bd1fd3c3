"""A gradient-boosted model of nightly prices: features, training, tuning and evaluation."""
