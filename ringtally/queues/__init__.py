"""Queue metrics: service level, wait and handle times, patience, queue depth and concurrency."""
