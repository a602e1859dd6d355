"""Structured Streaming jobs: windowed counts over file streams and running
sums over a growing versioned table. Results are republished as a new
version of a result table after every micro-batch."""
