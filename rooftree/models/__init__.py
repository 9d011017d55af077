"""Training, persistence and evaluation of price models and text classifiers."""
