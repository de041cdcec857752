"""Workforce analytics: agent identity resolution, occupancy, rankings and staffing needs."""
