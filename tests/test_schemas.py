"""Output schemas of the lazy jobs: names, order and types are part of each job's interface."""

from __future__ import annotations

import pytest

from stationlens import jobs

SCHEMAS = {
    "wind_climate": "struct<capital_id:bigint,year:int,month:int,days:bigint,wspd_mean:double,wpgt_max:decimal(10,2),gale_days:bigint>",
    "all_condition_streaks": "struct<condition:string,capital:string,start_date:date,end_date:date,duration_days:bigint>",
    "approx_distinct_days": "struct<station:string,est_days:double>",
    "approx_heavy_stations": "struct<station:string,est_share:double>",
    "approx_nearest_stations": "struct<capital_id:bigint,station:string,distance_m:double>",
    "approx_temperature_quantiles": "struct<capital_id:bigint,n_values:bigint,p10:double,p50:double,p90:double>",
    "archive_reconciliation": "struct<station:string,time:date,status:string,changed_columns:array<string>>",
    "calendar_day_records": "struct<capital_id:bigint,month:int,day:int,record_high:decimal(10,2),high_year:int,record_low:decimal(10,2),low_year:int>",
    "capital_days": "struct<capital_id:bigint,capital:string,station:string,weather_date:date,temp:decimal(10,2),tmax:decimal(10,2),tmin:decimal(10,2),rhum:int,prcp:decimal(10,2),snwd:decimal(10,2),wspd:decimal(10,2),wpgt:decimal(10,2),pres:decimal(10,2),tsun:decimal(10,2),cldc:decimal(10,2)>",
    "chunk_coverage": "struct<capital_id:bigint,y0:int,y1:int,station:string,row_count:bigint,has_data:boolean>",
    "climate_normals": "struct<capital_id:bigint,month:int,tmax_normal:double,tmin_normal:double,prcp_per_day:double,years:bigint>",
    "cold_waves": "struct<capital_id:bigint,start_date:date,end_date:date,days:bigint,lowest_tmin:decimal(10,2)>",
    "coldest_days": "struct<weather_date:date,tmin:decimal(10,2),capital:string>",
    "day_conditions": "struct<station:string,time:date,sunny:boolean,foggy:boolean,rainy:boolean,dry:boolean,snowy:boolean>",
    "degree_days": "struct<capital_id:bigint,year:int,month:int,hdd:decimal(20,2),cdd:decimal(20,2),days:bigint>",
    "distinct_places": "struct<id:bigint,country:string,capital:string,lat:double,lon:double,iso2:string>",
    "dry_spells_per_year": "struct<capital:string,year:int,start_date:date,end_date:date,duration_days:bigint>",
    "dry_streaks": "struct<capital:string,start_date:date,end_date:date,duration_days:bigint>",
    "fill_short_gaps": "struct<station:string,time:date,temp:double,tmax:double,tmin:double>",
    "fog_share_by_month": "struct<capital_id:bigint,month:int,humid_days:bigint,foggy_days:bigint,percentage:double>",
    "foggiest_places": "struct<capital:string,avg_rhum:bigint,foggy_days:bigint,total_precipitation:decimal(20,2),total_days:bigint,foggy_days_percentage:double>",
    "foggy_streaks": "struct<capital:string,start_date:date,end_date:date,duration_days:bigint>",
    "frost_dates": "struct<capital_id:bigint,year:int,last_spring_frost:date,first_autumn_frost:date,frost_free_days:int>",
    "heat_waves": "struct<capital_id:bigint,start_date:date,end_date:date,days:bigint,peak_tmax:decimal(10,2)>",
    "heavy_precipitation_days": "struct<capital_id:bigint,year:int,threshold:double,heavy_days:bigint,wettest:decimal(10,2)>",
    "hottest_days": "struct<weather_date:date,tmax:decimal(10,2),capital:string>",
    "hottest_place_per_year": "struct<year:int,capital_id:bigint,capital:string,mean_tmax:double,days:bigint>",
    "impute_from_neighbors": "struct<station:string,time:date,donor:string,donor_distance_m:double,tmax:decimal(10,2)>",
    "k_nearest_stations": "struct<capital_id:bigint,rank:int,station:string,distance_m:double>",
    "landing_inventory": "struct<src_file:string,slug:string,y0:int,y1:int,landed_at:timestamp,lines:bigint,first_day:date,last_day:date,superseded:bigint,station:string>",
    "link_distance_audit": "struct<capital_id:bigint,station:string,reported_m:double,computed_m:double,nearest:string,is_nearest:boolean>",
    "longest_streak_per_place": "struct<capital:string,condition:string,start_date:date,end_date:date,duration_days:bigint>",
    "measure_completeness": "struct<station:string,year:int,measure:string,reporting_days:bigint,days_with_value:bigint,share:double>",
    "monthly_anomaly_series": "struct<capital_id:bigint,year:int,month:int,tmax_mean:double,tmax_normal:double,tmax_anomaly:double,prcp_total:decimal(20,2),prcp_expected:double,prcp_anomaly:double>",
    "monthly_climate": "struct<capital_id:bigint,year:int,month:int,days:bigint,tmax_mean:double,tmin_mean:double,prcp_total:decimal(20,2),rainy_days:bigint,snow_days:bigint,sun_minutes:decimal(20,2)>",
    "nearest_stations": "struct<capital_id:bigint,station:string,distance_m:double>",
    "observation_revisions": "struct<station:string,time:date,versions:bigint,landings:bigint,first_landed_at:timestamp,last_landed_at:timestamp>",
    "orphan_observations": "struct<station:string,rows:bigint,first_day:date,last_day:date,in_catalog:boolean,padded_match:boolean>",
    "plan_chunks": "struct<capital_id:bigint,slug:string,y0:int,y1:int,start_date:date,end_date:date,path:string>",
    "pressure_drops": "struct<station:string,time:date,pres:decimal(10,2),prev_pres:decimal(10,2),fall:decimal(11,2)>",
    "quarantine_bad_rows": "struct<src_file:string,line_no:int,landed_at:timestamp,station:string,bad_columns:array<string>>",
    "rainiest_places": "struct<capital:string,total_precipitation:decimal(20,2),total_days:bigint>",
    "rainy_streaks": "struct<capital:string,start_date:date,end_date:date,duration_days:bigint>",
    "read_landed_observations": "struct<src_file:string,line_no:int,station:string,time:string,temp:string,tmax:string,tmin:string,rhum:string,prcp:string,snwd:string,wspd:string,wpgt:string,pres:string,tsun:string,cldc:string>",
    "record_extremes_per_place": "struct<capital_id:bigint,record_high:decimal(10,2),high_date:date,record_low:decimal(10,2),low_date:date>",
    "rolling_precipitation": "struct<station:string,time:date,prcp_7d:decimal(20,2),days_7d:bigint>",
    "shared_stations": "struct<station:string,place_count:bigint,capitals:array<string>>",
    "snow_seasons": "struct<capital_id:bigint,season:int,first_snow:date,last_snow:date,snow_days:bigint>",
    "snowiest_places": "struct<capital:string,snow_days:bigint>",
    "snowy_streaks": "struct<capital:string,start_date:date,end_date:date,duration_days:bigint>",
    "station_continuity": "struct<capital:string,start_date:date,end_date:date,constantly_work_days:bigint>",
    "station_coverage": "struct<station:string,first_day:date,last_day:date,reporting_days:bigint,span_days:bigint,coverage:double,rows:bigint>",
    "station_gaps": "struct<station:string,gap_start:date,gap_end:date,gap_days:bigint>",
    "station_list": "struct<id:string,name:string,country:string,region:string,latitude:double,longitude:double,elevation:double,timezone:string,distance:double,capital_id:bigint>",
    "station_reporting_runs": "struct<station:string,run_no:int,start_date:date,end_date:date,duration_days:bigint>",
    "sunny_streaks": "struct<capital:string,start_date:date,end_date:date,duration_days:bigint>",
    "temperature_anomalies": "struct<capital_id:bigint,weather_date:date,tmax:decimal(10,2),normal:double,anomaly:double>",
    "typed_observations": "struct<src_file:string,line_no:int,landed_at:timestamp,station:string,time:date,temp:decimal(10,2),tmax:decimal(10,2),tmin:decimal(10,2),rhum:int,prcp:decimal(10,2),snwd:decimal(10,2),wspd:decimal(10,2),wpgt:decimal(10,2),pres:decimal(10,2),tsun:decimal(10,2),cldc:decimal(10,2)>",
    "unlinked_places": "struct<capital_id:bigint,capital:string,reason:string>",
    "upsert_observations": "struct<station:string,time:date,temp:decimal(10,2),tmax:decimal(10,2),tmin:decimal(10,2),rhum:int,prcp:decimal(10,2),snwd:decimal(10,2),wspd:decimal(10,2),wpgt:decimal(10,2),pres:decimal(10,2),tsun:decimal(10,2),cldc:decimal(10,2),updated_at:timestamp>",
    "wettest_days": "struct<weather_date:date,prcp:decimal(10,2),capital:string>",
    "windiest_days": "struct<weather_date:date,wpgt:decimal(10,2),capital:string>",
    "yearly_climate": "struct<capital_id:bigint,year:int,days:bigint,tmax_mean:double,tmin_mean:double,prcp_total:decimal(20,2),rainy_days:bigint,snow_days:bigint,frost_days:bigint,ice_days:bigint>",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, sf001, name):
    assert getattr(jobs, name)(spark, sf001).schema.simpleString() == SCHEMAS[name]
