"""Jobs that train models on historical lake data and predict only on later, unseen rows."""
