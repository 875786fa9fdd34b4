"""Models that run training and inference on the executors. Only model parameters leave the cluster."""
