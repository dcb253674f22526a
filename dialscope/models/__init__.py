"""Models trained on preprocessed calls for dialer pacing, workforce planning and record repair.

Each model first aggregates its training calls into weighted groups, so fitting iterates over aggregates rather
than individual calls. Predictions run on the executors.
"""
