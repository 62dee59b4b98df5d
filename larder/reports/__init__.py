"""Business reports. Dimensional reports take a `StarSchema`, read from a warehouse or derived from its sources."""
