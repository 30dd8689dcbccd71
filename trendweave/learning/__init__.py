"""Models trained on posts: text classifiers, topic models and linear regression."""
