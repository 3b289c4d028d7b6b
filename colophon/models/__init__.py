"""Models that predict the probability that a work is research, and their training, storage and evaluation."""
