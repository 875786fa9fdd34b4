"""Enrichment data for bike trips: stations, landmarks, crime incidents and weather."""
