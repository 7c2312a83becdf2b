"""Structured Streaming jobs for city files, points, folder trees and word requests that
keep landing.  Every job runs from a checkpoint folder, so a stopped job restarts where it
ended without losing or repeating input."""
