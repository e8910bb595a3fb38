"""DataFrame-in, DataFrame-out steps of the classifier and its checks."""
