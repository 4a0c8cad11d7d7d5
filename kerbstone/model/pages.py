"""The three kinds of memory page that a producer samples from the game."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The game's page layouts, as name@byte offset:type, little-endian. Type i is a 32-bit integer,
# f a 32-bit float and u UTF-16 text; digits give the array shape or the number of text units.
# Bytes that no field covers are unused.
_PHYSICS_LAYOUT = """
    PacketID@0:i Gas@4:f Brake@8:f Fuel@12:f Gear@16:i RPM@20:i SteerAngle@24:f SpeedKmh@28:f
    Velocity@32:f3 AccG@44:f3 WheelSlip@56:f4 WheelPressure@88:f4 WheelAngularSpeed@104:f4
    TyreCoreTemp@152:f4 SuspensionTravel@184:f4 TC@204:f Heading@208:f Pitch@212:f Roll@216:f
    CarDamage@224:f5 PitLimiterOn@248:i ABS@252:f AutoShifterOn@264:i TurboBoost@276:f
    AirTemp@288:f RoadTemp@292:f LocalAngularVel@296:f3 FinalFF@308:f BrakeTemp@348:f4
    Clutch@364:f IsAIControlled@416:i TyreContactPoint@420:f4x3 TyreContactNormal@468:f4x3
    TyreContactHeading@516:f4x3 BrakeBias@564:f LocalVelocity@568:f3 SlipRatio@640:f4
    SlipAngle@656:f4 WaterTemp@712:f BrakePressure@716:f4 FrontBrakeCompound@732:i
    RearBrakeCompound@736:i PadLife@740:f4 DiscLife@756:f4 IgnitionOn@772:i StarterEngineOn@776:i
    IsEngineRunning@780:i KerbVibration@784:f SlipVibrations@788:f GVibrations@792:f
    ABSVibrations@796:f
"""
_GRAPHICS_LAYOUT = """
    PacketID@0:i Status@4:i Session@8:i CurrentTime@12:u15 LastTime@42:u15 BestTime@72:u15
    Split@102:u15 CompletedLaps@132:i Position@136:i ICurrentTime@140:i ILastTime@144:i
    IBestTime@148:i SessionTimeLeft@152:f DistanceTraveled@156:f IsInPit@160:i
    CurrentSectorIndex@164:i LastSectorTime@168:i NumberOfLaps@172:i TyreCompound@176:u34
    NormalizedCarPosition@248:f ActiveCars@252:i CarCoordinates@256:f60x3 CarID@976:i60
    PlayerCarID@1216:i PenaltyTime@1220:f Flag@1224:i Penalty@1228:i IdealLineOn@1232:i
    IsInPitLane@1236:i SurfaceGrip@1240:f MandatoryPitDone@1244:i WindSpeed@1248:f
    WindDirection@1252:f IsSetupMenuVisible@1256:i MainDisplayIndex@1260:i
    SecondaryDisplayIndex@1264:i TC@1268:i TCCUT@1272:i EngineMap@1276:i ABS@1280:i
    FuelXLap@1284:f RainLights@1288:i FlashingLights@1292:i LightsStage@1296:i
    ExhaustTemperature@1300:f WiperLV@1304:i DriverStintTotalTimeLeft@1308:i
    DriverStintTimeLeft@1312:i RainTyres@1316:i SessionIndex@1320:i UsedFuel@1324:f
    DeltaLapTime@1328:u16 IDeltaLapTime@1360:i EstimatedLapTime@1364:u16 IEstimatedLapTime@1396:i
    IsDeltaPositive@1400:i ISplit@1404:i IsValidLap@1408:i FuelEstimatedLaps@1412:f
    TrackStatus@1416:u34 MissingMandatoryPits@1484:i Clock@1488:f DirectionLightsLeft@1492:i
    DirectionLightsRight@1496:i GlobalYellow@1500:i GlobalYellow1@1504:i GlobalYellow2@1508:i
    GlobalYellow3@1512:i GlobalWhite@1516:i GlobalGreen@1520:i GlobalChequered@1524:i
    GlobalRed@1528:i MfdTyreSet@1532:i MfdFuelToAdd@1536:f MfdTyrePressureLF@1540:f
    MfdTyrePressureRF@1544:f MfdTyrePressureLR@1548:f MfdTyrePressureRR@1552:f
    TrackGripStatus@1556:i RainIntensity@1560:i RainIntensityIn10Min@1564:i
    RainIntensityIn30Min@1568:i CurrentTyreSet@1572:i StrategyTyreSet@1576:i GapAhead@1580:i
    GapBehind@1584:i
"""
_STATIC_LAYOUT = """
    SMVersion@0:u15 ACVersion@30:u15 NumberOfSessions@60:i NumCars@64:i CarModel@68:u33
    Track@134:u33 PlayerName@200:u33 PlayerSurname@266:u33 PlayerNick@332:u34 SectorCount@400:i
    MaxRPM@412:i MaxFuel@416:f PenaltiesEnabled@464:i AidFuelRate@468:f AidTireRate@472:f
    AidMechanicalDamage@476:f AllowTyreBlankets@480:f AidStability@484:f AidAutoclutch@488:i
    AidAutoBlip@492:i PitWindowStart@676:i PitWindowEnd@680:i IsOnline@684:i DryTyresName@688:u33
    WetTyresName@754:u33
"""


@dataclass(frozen=True)
class PageField:
    """One payload field and its place in the page."""

    name: str
    offset: int
    code: str
    shape: tuple[int, ...]

    @property
    def is_text(self) -> bool:
        return self.code == "u"

    @property
    def data_type(self) -> DataType:
        if self.is_text:
            return StringType()
        data_type = IntegerType() if self.code == "i" else FloatType()
        for _ in self.shape:
            data_type = ArrayType(data_type)
        return data_type


@dataclass(frozen=True)
class PageKind:
    """A kind of page; ``column`` names the struct that holds its payload in event tables."""

    name: str
    column: str
    size: int
    fields: tuple[PageField, ...]

    @property
    def topic(self) -> str:
        return f"telemetry.{self.name}.v1"

    @property
    def source(self) -> str:
        return f"shm_{self.name}"

    @property
    def table(self) -> str:
        return f"telemetry_{self.column}"

    @property
    def payload_type(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


def _fields(layout: str) -> tuple[PageField, ...]:
    return tuple(
        PageField(name, int(offset), code, tuple(int(n) for n in shape.split("x") if n))
        for name, offset, code, shape in re.findall(r"(\w+)@(\d+):([ifu])(\S*)", layout)
    )


PHYSICS = PageKind("physics", "physics", 800, _fields(_PHYSICS_LAYOUT))
GRAPHICS = PageKind("graphics", "graphics", 1588, _fields(_GRAPHICS_LAYOUT))
STATIC = PageKind("static", "statics", 820, _fields(_STATIC_LAYOUT))

# In the order in which pages of the same instant count as captured.
PAGE_KINDS = (PHYSICS, GRAPHICS, STATIC)

TOPIC_NAMES = {kind.name: kind.topic for kind in PAGE_KINDS}
BRONZE_TABLES = {kind.topic: kind.table for kind in PAGE_KINDS}
