SELECT * FROM dim_targetspeeds
