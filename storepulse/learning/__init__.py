"""Models trained on the reviews. Training and scoring both run as Spark jobs over the full dataset."""
