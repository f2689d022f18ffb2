"""Readers and writers. Paths may use any URI scheme supported by the cluster's Hadoop client."""
