"""DataFrame-to-DataFrame transforms: qualification, confidence, summary, trends and checks."""
