"""Feature extraction, classifiers, and the training, tuning and persistence of sentiment models."""
